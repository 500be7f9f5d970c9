"""Table-level billing operators: pure DataFrame-to-DataFrame functions."""
