"""Identity resolution for duplicate accounts that an exact email match misses."""
