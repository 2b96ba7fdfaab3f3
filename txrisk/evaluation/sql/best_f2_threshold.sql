SELECT model_name, t.threshold, t.f2, t.precision, t.recall, d.f2 AS default_f2, d.recall AS default_recall
FROM {{tuned_points}} t
JOIN {{confusion_metrics}} d USING (model_name)
