"""Components with fitted state: preprocessing, learners, stacking, scoring and evaluation."""
