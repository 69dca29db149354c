"""End-to-end jobs over a planning extract folder, one function per job."""
