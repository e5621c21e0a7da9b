"""Models trained on reviews and friendships.

Each training run needs a new output directory, so earlier models and reports are never overwritten.
"""
