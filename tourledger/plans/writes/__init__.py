"""Jobs that validate pending write requests and apply them to the store."""
