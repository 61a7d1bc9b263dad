"""Jobs: one function per query, taking a session and the tables folder."""
