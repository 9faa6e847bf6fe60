"""Graph algorithms on the network of taxi zones.

Trips are aggregated once into one materialized edge per zone pair, so iterations never rescan them
and can tolerate executor loss. Edges always stay distributed. As with MLlib models, the driver
holds only the solution state: one value per zone in the lookup table.
"""
