"""Jobs that build the lake: landing, bronze, silver, gold and table maintenance."""
