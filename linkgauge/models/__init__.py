"""Statistical and machine learning models of interface traffic."""
