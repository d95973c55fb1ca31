"""DataFrame-to-DataFrame operators over the auction tables."""
