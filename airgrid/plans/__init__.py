"""End-to-end jobs: one function per query, taking a session and a table folder."""
