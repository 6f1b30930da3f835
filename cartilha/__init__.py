"""Cartilha: a Bronze, Silver and Gold data lake on child literacy, built on PySpark."""
