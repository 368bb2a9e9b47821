"""End-to-end jobs composed from the operators.

``movies`` holds the rating roll-ups and rankings, ``cytometry`` the measurement gate and
researcher credit, ``clustering`` the k-means fits and trims, ``delivery`` the jobs that start
from delivered CSV lines, and ``cli`` the command-line entry points that take input and output
paths.
"""
