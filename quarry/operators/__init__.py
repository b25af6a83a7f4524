"""DataFrame operators: parsing, joins, Bloom filters, words, sorts, samples and logs."""
