"""Jobs that chain operators and write their results to a workspace. All are safe to rerun."""
