"""Prepare text corpora for training language models: extract, filter, deduplicate, mix, tokenise and score."""

from ebbline import errors
from ebbline.session import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(errors.__name__)
