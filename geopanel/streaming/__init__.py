"""Jobs that keep their result up to date while rows arrive."""
