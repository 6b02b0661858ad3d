"""Reading the landing metadata, the RAW tables and the evidence tables."""
