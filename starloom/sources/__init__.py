"""Readers and writers: raw feeds, the warehouse store and JDBC transfer."""
