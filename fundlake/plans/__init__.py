"""Wiring of the models into one build over a folder of landed tables."""
