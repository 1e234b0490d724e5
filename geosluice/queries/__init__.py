"""Ready-made jobs over the tables of :mod:`geosluice.sources.tables`.

Each takes a session and the folder that holds the tables, and returns a DataFrame. Jobs that write
also take an ``output`` folder, by default a fresh one on shared storage, and return what they read
back from it, with nested values as canonical JSON text.
"""

# Decimals of WKT in these jobs: about a centimetre in degrees, and all that street maps store.
DECIMALS = 7
