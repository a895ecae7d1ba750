"""Input table readers and atomic result writers. Interrupted jobs never expose partial output."""
