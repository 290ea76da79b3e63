"""Source tables, staging mirror and versioned publishing."""
