"""End-to-end runs that chain operators into one job."""
