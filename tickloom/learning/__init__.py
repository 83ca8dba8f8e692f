"""Representation learning: feature scaling, autoencoders and their downstream applications."""
