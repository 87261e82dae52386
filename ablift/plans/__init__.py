"""End-to-end jobs that read a folder of export tables and return results."""
