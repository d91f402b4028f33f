"""Extract the main text of web pages with a graphical model over their DOM trees."""
