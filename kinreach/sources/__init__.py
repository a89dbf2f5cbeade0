"""Log readers, and the filters and parsers that turn raw records into bids, id pairs, conversions and tags."""
