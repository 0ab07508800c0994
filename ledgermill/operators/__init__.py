"""Generic DataFrame transformations that are independent of the bank's schemas."""
