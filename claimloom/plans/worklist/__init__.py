"""The worklist: insured orders that have procedures but no document yet."""
