"""Data profiling of the five sheets, used as a basis for writing validation rules."""
