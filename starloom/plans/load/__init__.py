"""Load the three companies' extracts into the star schema.

Each source is first conformed to *candidates*: staging rows with the target table's schema plus three columns.
``copies`` is the number of joined source rows the candidate represents. For invalid rows, ``fault`` holds the
validation error and ``original`` preserves the raw values.
"""
