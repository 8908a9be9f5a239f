"""Entry points that compute each library result from a session and a data directory, using default settings.

``tables`` cleans and validates extracts, ``analyses`` runs analytical queries on a register, and
``workflows`` runs write jobs in the scratch directory and returns their output. To use other
settings, call the underlying function directly.
"""
