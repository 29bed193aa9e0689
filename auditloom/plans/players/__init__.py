"""Audits of player registrations and contract coverage of the events in each player's category."""
