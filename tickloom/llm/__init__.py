"""Text preprocessing for language model training: filtering, deduplication, scrubbing, formatting and tokenization.

The rest of tickloom does not depend on this subpackage. ``queries`` provides a built-in job for each operator.
"""
