"""DataFrame-to-DataFrame operators of the forecast and the line of balance."""
