"""Model fitting, for one population or for any number of independent groups at once.

Every fit has two phases. A fixed-size sketch of all customers is used only to initialize the candidates. Each
candidate is then iterated to convergence on the full data, sharing one Spark aggregation per step, and the one with
the lowest full-data loss is selected. Initializing near an optimum takes a handful of passes instead of hundreds.
"""
