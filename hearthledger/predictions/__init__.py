"""Models trained on giving history.

By default, models train on gifts made before the start of the last complete fiscal year.
Later data is held out for evaluation.
"""
