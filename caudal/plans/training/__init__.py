"""Staff training data: JSON track catalogues and the event log of step completion toggles."""
