"""Pipeline jobs that move data from the publisher to the serving table."""
