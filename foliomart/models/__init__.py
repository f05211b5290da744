"""The warehouse models: four staging views, five dimensions and three facts."""
