"""Service desk reports that group by label, as consumers of the display tables do."""
