"""Evaluate models and rules against investigator labels, and train a classifier on those labels."""
