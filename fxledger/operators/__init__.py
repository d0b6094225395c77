"""DataFrame -> DataFrame operators over quotes, rates, books and valuations."""
