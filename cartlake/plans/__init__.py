"""Definitions of the bronze, silver and gold tables as lazy DataFrame plans."""
