"""Models trained on Spark for match weights, match classification, values and surnames."""
