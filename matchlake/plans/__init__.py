"""Jobs that run operators against stored tables, from single loads to the audited workflow."""
