"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take and return DataFrames. Unless documented otherwise, an operator returns one row per input row,
including duplicates, with its result columns added. Result columns overwrite input columns of the same name, all
other columns pass through, and empty input produces empty output.
"""
