"""Interval analysis of hospital stays: occupancy, readmissions, overlaps and transfers."""
