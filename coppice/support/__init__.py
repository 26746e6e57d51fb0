"""What all other packages lean on: the session, bounded collects, small files and scratch space."""
