"""Tests for retries, fallbacks and rate limiting. All bios, chat responses and the API key are synthetic."""

import io
import json
import time
import uuid
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pytest

from guildbook.jobs.batch import enrich_batch, journal_calls
from guildbook.models import (
    DEFAULT_PROMPT,
    CallPolicy,
    ChatModel,
    KeywordModel,
    ModelUnavailable,
    Prompt,
    hosted_model,
)
from guildbook.models.endpoint import API_KEY_ENV_VAR
from guildbook.models.prompt import prompt_from_file, prompt_from_table
from guildbook.operators.enrichment import Enricher
from guildbook.operators.requests import render_requests
from guildbook.plans.enrichment import enrich_with_live_model
from guildbook.sources.tables import PROMPT_CONFIGS
from tests.support import create_dataframe, collect_sorted_tuples

MINIMAL_PROMPT = Prompt("test", "Be brief.", "{bio}")
NO_WAIT_POLICY = CallPolicy(retry_wait=0, rate_limit_wait=0, workers=2)


@pytest.fixture
def call_folder(tmp_path):
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


@pytest.fixture
def scripted_model(call_folder):
    """Return a fake model that records each call to a file. The bio's nth word sets the outcome of attempt n."""

    class Throttled(Exception):
        status = 429

    def client(messages: list[dict]) -> str:
        bio = messages[-1]["content"]
        if len(messages) == 1:
            return "ready"
        prior_attempts = sum(
            json.loads(file.read_text())["bio"] == bio
            for file in call_folder.glob("*.json")
        )
        temp_file = call_folder / uuid.uuid4().hex
        temp_file.write_text(
            json.dumps({"bio": bio, "messages": messages, "time": time.time()})
        )
        temp_file.rename(temp_file.with_suffix(".json"))
        step = bio.split()[prior_attempts]
        if step in ("throttle", "crash"):
            raise (
                Throttled("slow down")
                if step == "throttle"
                else TimeoutError("no route")
            )
        valid_response = '{"skills": ["SQL"], "persona": "Passive", "confidence_score": 80, "reasoning": "so"}'
        return {
            "good": valid_response,
            "prose": " Sorry. ",
            "list": "[]",
            "mistyped": '{"skills": null}',
        }[step]

    return ChatModel("scripted", lambda: client)


def read_recorded_calls(folder) -> list[dict]:
    return sorted(
        (json.loads(file.read_text()) for file in folder.glob("*.json")),
        key=lambda call: call["time"],
    )


def records(spark, bios: list[str]):
    rows = [(record_id, "Ann", bio) for record_id, bio in enumerate(bios)]
    return create_dataframe(
        spark, "record_id bigint, member_name string, bio_or_comment string", rows
    )


def test_retries_only_failures_and_uses_last_attempt(
    spark, scripted_model, call_folder
):
    bios = [
        "good",
        "good",
        "throttle prose good",
        "list crash prose",
        "prose prose list",
        "crash crash throttle",
        "mistyped",
    ]
    enriched_df = Enricher(scripted_model, MINIMAL_PROMPT, NO_WAIT_POLICY).enrich(
        records(spark, bios)
    )

    assert collect_sorted_tuples(
        enriched_df,
        "record_id",
        "attempts",
        "outcome",
        "persona",
        "confidence_score",
        "skills",
    ) == [
        (0, 1, "ok", "Passive", 0.8, ["SQL"]),
        (1, 1, "ok", "Passive", 0.8, ["SQL"]),
        (2, 3, "ok", "Passive", 0.8, ["SQL"]),
        (3, 3, "invalid_json", "Unknown", 0.0, []),
        (4, 3, "bad_shape", "Error", 0.0, []),
        (5, 3, "call_failed", "Error", 0.0, []),
        (6, 1, "unstorable", None, None, None),
    ]
    assert collect_sorted_tuples(
        enriched_df.filter("record_id IN (3, 5)"),
        "record_id",
        "reasoning",
        "raw_response",
    ) == [
        (3, "Failed to parse AI response", "Sorry."),
        (5, "Error: no usable reply, HTTP status 429: Throttled: slow down", ""),
    ]
    assert Counter(call["bio"] for call in read_recorded_calls(call_folder)) == {
        bio: len(bio.split()) for bio in bios
    }


def test_retry_delay_is_longer_after_rate_limit(spark, scripted_model, monkeypatch):
    delays = []
    monkeypatch.setattr("guildbook.operators.enrichment.sleep", delays.append)
    Enricher(scripted_model, MINIMAL_PROMPT, CallPolicy(workers=1)).enrich(
        records(spark, ["throttle prose good"])
    )
    assert delays == [3.0, 1.0]


def test_worker_backs_off_exponentially_while_rate_limited(spark, tmp_path):
    class Throttled(Exception):
        status = 429

    def client(_messages: list[dict]) -> str:
        with open(tmp_path / "times", "a") as times_file:
            print(time.time(), file=times_file)
        if time.time() < float((tmp_path / "times").read_text().split()[0]) + 2:
            raise Throttled()
        return '{"persona": "Passive"}'

    policy = CallPolicy(attempts=2, retry_wait=0, rate_limit_wait=0.1, workers=1)
    batch_df = records(spark, [f"bio {i}" for i in range(200)])
    enriched_df = Enricher(
        ChatModel("throttling", lambda: client), MINIMAL_PROMPT, policy
    ).enrich(batch_df)

    assert collect_sorted_tuples(enriched_df, "persona") == [("Passive",)] * 200
    call_times = [float(line) for line in (tmp_path / "times").read_text().split()]
    assert len(call_times) <= 205 and all(
        call_times[i + 1] - call_times[i] >= 0.1 * 2**i for i in range(3)
    )


def test_call_journal_records_failure_causes_and_client_error_messages(
    spark, scripted_model, call_folder, tmp_path
):
    policy = CallPolicy(retry_wait=0.1, rate_limit_wait=1, workers=1)
    batch_df = records(spark, ["crash throttle mistyped"] * 2)
    calls_df = journal_calls(
        batch_df, scripted_model, str(tmp_path / "run"), MINIMAL_PROMPT, policy
    )
    expected_attempts = [
        (
            1,
            None,
            None,
            "timeout",
            "the model did not answer: TimeoutError: no route",
            False,
            1,
        ),
        (
            2,
            None,
            429,
            "rate_limited",
            "no usable reply, HTTP status 429: Throttled: slow down",
            False,
            2,
        ),
        (3, None, 200, "unstorable", "skills is not a list of strings", True, 0),
    ]
    assert collect_sorted_tuples(calls_df) == [
        (record_id, *attempt) for record_id in (0, 1) for attempt in expected_attempts
    ]
    assert (
        spark.read.parquet(str(tmp_path / "run/results")).count() == 2
        and len(read_recorded_calls(call_folder)) == 3
    )


def test_live_query_requires_hosted_model(spark, awkward_dir):
    with pytest.raises(ModelUnavailable, match="model.url"):
        enrich_with_live_model(spark, awkward_dir)


def test_restart_calls_model_only_for_bios_missing_from_journal(
    spark, scripted_model, call_folder, tmp_path
):
    enricher = Enricher(scripted_model, MINIMAL_PROMPT, NO_WAIT_POLICY)
    journal_path = str(tmp_path / "journal")
    enricher.enrich(records(spark, ["prose good", "good dropped"]), journal_path)
    rerun_df = enricher.enrich(
        records(spark, ["prose good", "list good"]), journal_path
    )
    assert collect_sorted_tuples(rerun_df, "record_id", "attempts", "outcome") == [
        (0, 2, "ok"),
        (1, 2, "ok"),
    ]
    assert len(read_recorded_calls(call_folder)) == 5


def test_restart_after_partial_batch_does_not_repeat_calls(
    spark, scripted_model, call_folder, tmp_path
):
    def answer_once_then_fail(*args):
        if read_recorded_calls(call_folder):
            raise RuntimeError("power cut")
        return scripted_model.answer(*args)

    batch_df = records(spark, [f"good {i}" for i in range(12)])
    journal_path = str(tmp_path / "journal")
    enricher = Enricher(
        scripted_model, MINIMAL_PROMPT, replace(NO_WAIT_POLICY, wave_size=4)
    )
    with pytest.raises(RuntimeError, match="power cut"):
        replace(enricher, model=SimpleNamespace(answer=answer_once_then_fail)).enrich(
            batch_df, journal_path
        )
    assert 0 < len(read_recorded_calls(call_folder)) < 12
    assert (
        collect_sorted_tuples(enricher.enrich(batch_df, journal_path), "outcome")
        == [("ok",)] * 12
    )
    assert len(read_recorded_calls(call_folder)) == 12


def test_batch_sends_system_and_user_messages_and_pauses_between_calls(
    spark, scripted_model, call_folder, tmp_path
):
    policy = replace(NO_WAIT_POLICY, workers=1, pause=0.2)
    batch_df = records(spark, ["good 1", "good 2", "mistyped"])
    results_df = enrich_batch(
        batch_df, scripted_model, str(tmp_path / "results"), MINIMAL_PROMPT, policy
    )

    assert (
        collect_sorted_tuples(results_df, "record_id")
        == collect_sorted_tuples(results_df, "record_id")
        == [(0,), (1,)]
    )
    calls = read_recorded_calls(call_folder)
    assert len(calls) == 3
    assert all(
        later["time"] - earlier["time"] >= 0.2
        for earlier, later in zip(calls, calls[1:])
    )
    assert calls[0]["messages"] == [
        {"role": "system", "content": "Be brief."},
        {"role": "user", "content": calls[0]["bio"]},
    ]


def test_missing_api_key_fails_before_batch_starts(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(ModelUnavailable, match=API_KEY_ENV_VAR):
        enrich_batch(
            records(spark, ["bio"]),
            hosted_model("https://model.invalid/chat", "m"),
            str(tmp_path / "results"),
        )
    assert not (tmp_path / "results").exists()


def test_hosted_client_uses_chat_completions_api(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (
                request.full_url,
                request.get_header("Authorization"),
                json.loads(request.data),
                timeout,
            )
        )
        return io.BytesIO(b'{"choices": [{"message": {"content": "hello"}}]}')

    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    messages = [{"role": "user", "content": "hi"}]
    assert (
        hosted_model("https://model.invalid/chat", "m").connect()(messages) == "hello"
    )
    assert sent_requests == [
        (
            "https://model.invalid/chat",
            "Bearer made-up-key",
            {"model": "m", "messages": messages},
            60.0,
        )
    ]


def test_keyword_model_distinguishes_help_offers_from_requests(spark):
    bios = [
        "Happy to help with Python and SQL.",
        "Could someone mentor me in options?",
        "Pythonic prose.",
    ]
    enriched_df = Enricher(KeywordModel()).enrich(records(spark, bios))
    assert collect_sorted_tuples(
        enriched_df, "record_id", "persona", "skills", "confidence_score"
    ) == [
        (0, "Mentor Material", ["python", "sql"], 0.7),
        (1, "Needs Guidance", ["options"], 0.6),
        (2, "Passive", [], 0.2),
    ]


def test_prompts_load_from_file_or_table_without_fallback(spark, tmp_path):
    (tmp_path / "prompt.json").write_text(
        '{"system_context": "é", "enrichment_prompt": "{{{bio}}}"}', "utf-8"
    )
    assert prompt_from_file(spark, str(tmp_path / "prompt.json")) == Prompt(
        "prompt.json", "é", "{{{bio}}}"
    )
    configs_df = create_dataframe(
        spark, PROMPT_CONFIGS, [("a", None, "{bio}"), ("draft", "", "{name}")]
    )
    assert prompt_from_table(configs_df, "a") == Prompt("a", None, "{bio}")
    for version in ("draft", "absent"):
        with pytest.raises(LookupError, match=version):
            prompt_from_table(configs_df, version)
    with pytest.raises(ValueError):
        Prompt("draft", None, "{name}")


def test_render_requests_logs_invalid_templates_and_has_default_prompt(spark, caplog):
    members_df = create_dataframe(
        spark, "member_id bigint, bio_or_comment string", [(1, "my {bio}")]
    )
    assert render_requests(
        members_df, create_dataframe(spark, PROMPT_CONFIGS, [("draft", "", "{")])
    ).isEmpty()
    assert "draft" in caplog.text
    assert render_requests(
        members_df
    ).first().user_message == DEFAULT_PROMPT.template.format(bio="my {bio}")
