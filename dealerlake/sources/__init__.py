"""Input readers, declared schemas and the folder-backed table store."""
