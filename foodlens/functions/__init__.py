"""Column expressions: text cleaning, province detection, category flags and JSON codecs."""
