"""Column expressions for text cleaning, strict date parsing, exact rate calculation and masking."""
