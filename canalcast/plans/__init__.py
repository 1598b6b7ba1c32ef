"""End-to-end query plans: each reads the input tables from a folder and
returns one lazy DataFrame (jobs that must write do so under the session's
shared checkpoint folder and return what they read back)."""
