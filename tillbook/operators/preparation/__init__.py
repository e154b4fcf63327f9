"""Data preparation and profiling, from raw rows and feed reports to the modelling panel."""
