"""General DataFrame operators: parsing, cleaning, reshaping, ranking and statistics."""
