"""Business rules implemented as DataFrame transformations.

People are grouped into households, each gift is attributed to one household, and households are classified
by their giving history. ``hearthledger.plans.giving_model`` connects these transformations to the sources.
"""
