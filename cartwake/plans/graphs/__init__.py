"""Graph analytics on products linked by browsing behaviour and users linked by clicks."""
