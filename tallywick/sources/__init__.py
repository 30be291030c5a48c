"""Input tables with declared schemas, and the output tables and files that jobs write."""
