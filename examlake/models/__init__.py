"""Statistical models of questions, students and traffic."""
