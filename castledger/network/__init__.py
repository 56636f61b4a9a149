"""Casting network analyses: collaborations and the position of women in the network."""
