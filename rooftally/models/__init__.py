"""Models that explain prices and predict the values held out during cleaning."""
