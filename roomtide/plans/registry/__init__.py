"""The registry of sensors and spaces, and the location files it is built from."""
