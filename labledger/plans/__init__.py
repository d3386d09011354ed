"""Jobs over the lab tables, each a DataFrame plan built from the operators."""
