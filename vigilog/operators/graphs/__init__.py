"""Graph analyses of the links between IP addresses and accounts."""
