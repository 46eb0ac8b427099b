"""Text corpus preprocessing for language model training.

Each operator is a DataFrame transformation, and `queries` exposes them as jobs that read a
directory of tables. Nothing else in the library depends on this package.

Row-wise operators return every input row, including duplicates, and add columns that overwrite
any with the same name. Cross-row operators read only the specified columns. Empty input always
produces an empty result.
"""
