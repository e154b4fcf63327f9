"""Analyses of how external factors and promotions relate to sales."""
